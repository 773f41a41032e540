"""Default language tables for deployments that don't provide their own."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# ISO 639-1 codes with their three-letter ISO 639-2/T codes.
ISO_639 = """
aa=aar ab=abk ae=ave af=afr ak=aka am=amh an=arg ar=ara as=asm av=ava ay=aym az=aze ba=bak be=bel bg=bul bh=bih
bi=bis bm=bam bn=ben bo=bod br=bre bs=bos ca=cat ce=che ch=cha co=cos cr=cre cs=ces cu=chu cv=chv cy=cym da=dan
de=deu dv=div dz=dzo ee=ewe el=ell en=eng eo=epo es=spa et=est eu=eus fa=fas ff=ful fi=fin fj=fij fo=fao fr=fra
fy=fry ga=gle gd=gla gl=glg gn=grn gu=guj gv=glv ha=hau he=heb hi=hin ho=hmo hr=hrv ht=hat hu=hun hy=hye hz=her
ia=ina id=ind ie=ile ig=ibo ii=iii ik=ipk io=ido is=isl it=ita iu=iku ja=jpn jv=jav ka=kat kg=kon ki=kik kj=kua
kk=kaz kl=kal km=khm kn=kan ko=kor kr=kau ks=kas ku=kur kv=kom kw=cor ky=kir la=lat lb=ltz lg=lug li=lim ln=lin
lo=lao lt=lit lu=lub lv=lav mg=mlg mh=mah mi=mri mk=mkd ml=mal mn=mon mr=mar ms=msa mt=mlt my=mya na=nau nb=nob
nd=nde ne=nep ng=ndo nl=nld nn=nno no=nor nr=nbl nv=nav ny=nya oc=oci oj=oji om=orm or=ori os=oss pa=pan pi=pli
pl=pol ps=pus pt=por qu=que rm=roh rn=run ro=ron ru=rus rw=kin sa=san sc=srd sd=snd se=sme sg=sag si=sin sk=slk
sl=slv sm=smo sn=sna so=som sq=sqi sr=srp ss=ssw st=sot su=sun sv=swe sw=swa ta=tam te=tel tg=tgk th=tha ti=tir
tk=tuk tl=tgl tn=tsn to=ton tr=tur ts=tso tt=tat tw=twi ty=tah ug=uig uk=ukr ur=urd uz=uzb ve=ven vi=vie vo=vol
wa=wln wo=wol xh=xho yi=yid yo=yor za=zha zh=zho zu=zul
""".split()

# Languages that detection can return. Each has an OCR pack with the same code.
SUPPORTED = """
afr ara aze bel ben bul cat ces dan deu ell eng epo est eus fin fra glg heb hin hrv hun ind isl ita jpn kan
kor lav lit mal mkd mlt msa nld nor pol por ron rus slk slv spa sqi srp swa swe tam tel tgl tha tur ukr vie
""".split()

# Additional OCR packs (scripts, historical variants and helpers) that a file name or option can request.
OTHER_PACKS = "chi-sim chi-tra chr deu-frak dev enm equ frk frm grc ita-old osd slk-frak spa-old".split()


def standard_codes(spark: SparkSession) -> DataFrame:
    """Return the default language codes, with columns `iso1`, `iso3` and `supported`."""
    iso1, iso3 = zip(*(pair.split("=") for pair in ISO_639), strict=True)
    supported = [code in SUPPORTED for code in iso3]
    return spark.createDataFrame(
        pa.table({"iso1": iso1, "iso3": iso3, "supported": supported})
    )


def standard_packs(spark: SparkSession) -> DataFrame:
    """Return the `code` of each default OCR language pack."""
    return spark.createDataFrame(pa.table({"code": SUPPORTED + OTHER_PACKS}))
